"""Operators for preparing language-model training text, each with its own module.

``bpe`` (tokens), ``simhash`` (near copies), ``urls`` (address filters),
``quality`` (text and site rules), ``pii`` (personal data), ``licenses``
(known licence texts), ``toxicity`` (factorization machine), ``mixing``
(source weights), ``neighbours`` (nearest vectors) and ``sharding``
(placement). ``queries`` runs each of them over a folder's tables.
"""
