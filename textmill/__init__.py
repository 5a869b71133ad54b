"""textmill: Han-script text analytics on Apache Spark.

Topic-model preparation (segmentation, cleaning, corpus TF-IDF dictionaries,
document-term matrices, LDA) and retrieval question answering (keyword
extraction, inverted index, BM25) expressed as DataFrame jobs.
"""

__version__ = "0.1.0"
