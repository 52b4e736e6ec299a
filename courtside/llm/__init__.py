"""Preparation of text and vectors for training language models.

Documents are read from a table with ``doc_id`` and ``text``; every operator
takes a DataFrame and returns one, and ``jobs`` applies them to whole tables.
Code that runs inside Spark tasks is sent along with the task, so executors
need only the public packages it uses.
"""

from courtside.sources.workers import ship_by_value

ship_by_value(__name__)
