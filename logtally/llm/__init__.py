"""Operations on text and vector corpora that prepare data for language-model training."""
