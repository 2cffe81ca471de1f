"""DataFrame -> DataFrame operators, grouped by subject.

``words``       word counting over lines of text
``ranking``     top-k, per-group top-k and distributed global ranks
``profiles``    table shape, numeric summaries, value and pair counts
``cleaning``    campaign casts, repairs, derived columns and row filters
``tokens``      model tokens, stop words, corpus singletons, frequencies
``features``    vocabularies, term counts, IDF, TF-IDF, category indexes
``evaluation``  seeded splits, confusion matrices, weighted F1
``sketches``    bounded-memory estimates: distinct words, heavy hitters, quantiles
``csv_exports`` header checks and quote repair for raw CSV lines
"""
