"""Jobs that prepare text and embeddings for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of a folder.
"""
