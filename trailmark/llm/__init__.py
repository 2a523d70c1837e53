"""Preparing text corpora for language-model training: filtering, de-duplication, scoring, mixing and sharding.

Each module holds one operator. Operators take DataFrames with the columns
``doc_id`` and ``text`` and keep whatever other columns the rows carry; the
``*_job`` functions apply them to a folder of tables.
"""
