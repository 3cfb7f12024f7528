"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``on_tables`` runs them over a folder of
tables with production parameters. Nothing else in the library imports this
package.
"""
