"""Operations on text corpora, web pages and embeddings for preparing training data."""
