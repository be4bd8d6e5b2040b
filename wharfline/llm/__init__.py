"""Operators that turn a web crawl into training data for language models.

================== ================================================================================
`quality`          filters out texts that fail character or common-word checks for natural language
`language_id`      identifies the language of a text by the dictionary that compresses it best
`url_filter`       allows or blocks URLs using rules and a trained model
`licenses`         detects licence notices and classifies them by family
`jaccard_join`     finds near-duplicate texts by the Jaccard similarity of their word n-grams
`embedding_dedup`  finds near-duplicate embeddings by cosine similarity
`surrogates`       replaces personal data with realistic synthetic values
`piece_transducer` encodes and decodes text with a SentencePiece model
`token_files`      reads and writes token ids in indexed binary files
`packing`          packs documents into fixed-length sequences
================== ================================================================================

`queries` applies each operator to the tables in a data directory. This package requires the ``llm``
extra, and nothing outside it depends on it.
"""
