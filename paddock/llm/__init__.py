"""Operators that prepare text for language-model training, one module each.

Every operator takes and returns DataFrames, works on whole tables and whole
texts, and survives the loss of executors. Jobs over a folder of tables are in
:mod:`paddock.llm.queries`.
"""
