"""Operators that prepare a text corpus for training language models.

Each module contains one DataFrame operator, or a kernel that runs inside an operator's tasks.
:mod:`understory.llm.jobs` applies them to a directory of tables. Nothing else in the library
imports this package.
"""
