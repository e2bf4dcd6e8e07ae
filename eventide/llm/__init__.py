"""Preparing text corpora for language-model training.

Each module holds one operator with its general interface and, where a job
applies it to the standard tables, a function of (spark, folder) that does so.
Nothing outside this package imports it.
"""
