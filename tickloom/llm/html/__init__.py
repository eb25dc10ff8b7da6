"""Main-text extraction from web pages by wrapper induction."""
