"""Jobs that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or web pages), with
its own parameters and outputs; ``queries`` applies them to the stored tables.
"""
