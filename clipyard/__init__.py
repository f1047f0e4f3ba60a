"""clipyard: Spark jobs that prepare, batch, tokenize and score speech-recognition corpora.

Every operator is a plain function from DataFrame to DataFrame (so it composes with
``df.transform``); jobs in :mod:`clipyard.jobs` bind operators to the corpus tables.
"""

__version__ = "0.1.0"
