"""Preparation of text and vectors for training language models, at corpus scale.

One operator per module, each DataFrame in, DataFrame out; ``queries`` applies them to a
folder of tables. Nothing else in the library depends on this subpackage.
"""
