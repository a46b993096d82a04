"""Extraction of the main text from web pages; see :mod:`listpulse.llm.html.extraction`."""
