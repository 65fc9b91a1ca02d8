"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames.  Texts are always read whole;
what a task gathers is bounded by documented parameters, never by the corpus.
"""
