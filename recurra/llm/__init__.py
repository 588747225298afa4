"""Operations for preparing language-model training data: quality scoring, near-duplicate and
repeated-passage removal, benchmark decontamination, license, personal-data and secret scans,
tokenization and vector search. Each module holds one operator and a job that applies it to a
folder of tables."""
