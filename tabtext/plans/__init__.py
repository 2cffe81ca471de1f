"""Batch jobs and table-level reports, each a function of a session and input paths.

``word_reports``     word counts, top words, ranks and line heads over lines of text
``campaign_reports`` profiles, casts and the cleaning job over raw campaign records
``csv_exports``      reading folders of raw campaign CSV exports, header checks, quote repair
``text_features``    tokens, vocabularies, term counts, IDF and TF-IDF in long form
``success_model``    training, tuning, saving and scoring the campaign success model
``campaign_model``   reports of one training run: summary, grid, test predictions, metrics, scores
``document_model``   the same classifier trained on documents and their quality labels
``sketch_reports``   bounded-memory estimates over words and goals
``outcome_reports``  success rates by country and by goal size
"""
