"""DataFrame-to-DataFrame operators.

The operators share a few schemas, with consistent parameter names:

* ``texts``: any key columns and ``text``.
* ``lines``: ``lang, book_id, line_no, text``, one row per line of a book.
* ``counts``: any key columns, ``word`` and its number of occurrences ``n``.
* ``book_counts``: counts keyed by ``lang, book_id``.
* ``totals``: counts keyed by ``lang``.
* ``stop_words``: ``lang, word``, lowercased; duplicate rows are allowed.

Operators that expect a *materialized* input scan it more than once. Any DataFrame gives the same
result, but materializing it (see ``runtime.scratch.materialize``) avoids repeated tokenization.
"""
