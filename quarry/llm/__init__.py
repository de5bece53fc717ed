"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with its general interface, and the thin corpus job that
applies it to a folder's whole ``documents`` table.  Nothing outside this package needs it.
"""
