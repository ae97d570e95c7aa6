"""Operators for preparing text corpora: quality, filtering, deduplication and tokenization.

Every operator takes DataFrames and returns a DataFrame. Nothing outside this
package depends on it.
"""
