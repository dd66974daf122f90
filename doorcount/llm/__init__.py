"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames and, below it, the job that
applies it to the tables of a folder.  Shared parts:

* ``text``   -- words of Arrow string columns as 64-bit hashes
* ``shared`` -- readers, scratch folders and joins on sets of ids
* ``tokens`` -- cached encoding with tokenizer files
"""
