-- Presence and type of each input column the feature job needs, from the information schema.
WITH expected(column_name, required, kind) AS (
    VALUES ('date0', true, 'text'),
        ('date1', true, 'text'),
        ('date2', true, 'text'),
        ('date3', true, 'text'),
        ('date4', true, 'text'),
        ('change_status_date0', false, 'text'),
        ('change_status_date1', false, 'text'),
        ('change_status_date2', false, 'text'),
        ('change_status_date3', false, 'text'),
        ('change_status_date4', false, 'text'),
        ('img_red_mean_date1', false, 'number'),
        ('img_green_mean_date1', false, 'number'),
        ('img_blue_mean_date1', false, 'number'),
        ('img_red_std_date1', false, 'number'),
        ('img_green_std_date1', false, 'number'),
        ('img_blue_std_date1', false, 'number'),
        ('img_red_mean_date2', false, 'number'),
        ('img_green_mean_date2', false, 'number'),
        ('img_blue_mean_date2', false, 'number'),
        ('img_red_std_date2', false, 'number'),
        ('img_green_std_date2', false, 'number'),
        ('img_blue_std_date2', false, 'number'),
        ('img_red_mean_date3', false, 'number'),
        ('img_green_mean_date3', false, 'number'),
        ('img_blue_mean_date3', false, 'number'),
        ('img_red_std_date3', false, 'number'),
        ('img_green_std_date3', false, 'number'),
        ('img_blue_std_date3', false, 'number'),
        ('img_red_mean_date4', false, 'number'),
        ('img_green_mean_date4', false, 'number'),
        ('img_blue_mean_date4', false, 'number'),
        ('img_red_std_date4', false, 'number'),
        ('img_green_std_date4', false, 'number'),
        ('img_blue_std_date4', false, 'number'),
        ('img_red_mean_date5', false, 'number'),
        ('img_green_mean_date5', false, 'number'),
        ('img_blue_mean_date5', false, 'number'),
        ('img_red_std_date5', false, 'number'),
        ('img_green_std_date5', false, 'number'),
        ('img_blue_std_date5', false, 'number'),
        ('urban_type', false, 'text'),
        ('geography_type', false, 'text'),
        ('change_type', true, 'text')
), actual AS (
    SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'parcels'
)
SELECT e.column_name, e.required, a.column_name IS NOT NULL AS present,
       CASE a.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float' ELSE lower(a.data_type) END AS data_type,
       CASE WHEN a.column_name IS NULL THEN NOT e.required
            WHEN e.kind = 'text' THEN a.data_type = 'VARCHAR'
            ELSE a.data_type IN ('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') OR a.data_type LIKE 'DECIMAL%' END AS ok
FROM expected e LEFT JOIN actual a USING (column_name)
