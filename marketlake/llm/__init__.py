"""Operations on text corpora for training language models: filtering, deduplication,
decontamination, mixing, page extraction and archives."""
