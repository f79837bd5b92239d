"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames or columns;
``ledgerline.llm.jobs`` applies each to the tables of a source folder.
"""
