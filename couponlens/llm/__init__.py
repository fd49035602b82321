"""Preparation of text, page and vector tables for training language models.

One module per operator; :mod:`couponlens.llm.queries` applies each to the
tables of a data folder.  Nothing else in the package imports this one.
"""
