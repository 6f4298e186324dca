"""Training-corpus operators: sharding, web archives, deduplication, mixing, token
files, nearest vectors and quality scores over tables of documents.  `jobs` applies
each of them to the tables of a data folder."""
