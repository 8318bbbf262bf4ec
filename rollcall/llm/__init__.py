"""Operators that prepare a text corpus for language-model training, one module each.

They stand beside the attendance reports and nothing else in the library imports them.
Every module offers the operator on any DataFrame and a job of (spark, tables_dir) that
applies it to a whole table with production parameters.
"""
