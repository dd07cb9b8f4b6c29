"""Operators that prepare text corpora for training language models. See README.md in this folder.

Operators that return their input rows preserve every input column, except that an output column
overwrites an input column of the same name. No other column name collisions are possible.
"""
