"""relevo: search-relevance scoring as Spark DataFrame jobs.

The package joins search phrases to catalog products, cleans and tokenises
their text, derives lexical, fuzzy, TF-IDF and embedding features, trains
regression models and blends them into one relevance score.

Layout:
    sources    readers with explicit schemas, the table store, CSV export
    functions  Column -> Column building blocks (tokens, n-grams, cleaning)
    operators  DataFrame -> DataFrame operators (features, vectors, models)
    plans      whole jobs over a folder of input tables
    streaming  Structured Streaming jobs over the rater-judgment feed
"""

__version__ = "0.1.0"
