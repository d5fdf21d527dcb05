"""Preparing text and vectors as training data for language models.

Every module holds one operator that takes and returns DataFrames; ``queries`` applies each of
them to a folder of tables. Texts are always read whole. Words are runs of characters other than
the ASCII white space characters (space, tab, line feed, vertical tab, form feed, carriage
return).
"""
