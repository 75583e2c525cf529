"""Operations on text, page and vector tables for preparing language-model training data."""
