"""Operators for a text corpus with ``dataset`` and ``text`` columns.

Word matching is exact, so it is sensitive to case, punctuation and Unicode form. Null text yields
no words, and repeated text is not deduplicated.
"""
