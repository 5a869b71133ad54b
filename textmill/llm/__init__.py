"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents. Operators take the
names of the columns they read, ignore all others, and return their results
under the row's id. Texts are always read whole; a null text counts as empty.
"""

from textmill.session import ship_by_value

# Functions that run in Python workers travel with the task, so executors
# need no installed copy of this package.
ship_by_value(__name__)
