"""Operations that prepare text corpora for language-model training.

Each module holds one operation on whole DataFrames: scoring, extraction,
filtering, formatting, redaction, decontamination, tokenisation and
near-duplicate search.  `queries` applies them to a folder of tables.
"""
