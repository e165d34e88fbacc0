"""Jobs that turn raw text, chats and embeddings into language-model training data."""
