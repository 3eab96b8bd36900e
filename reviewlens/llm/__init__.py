"""Preparing text for language-model training: filters, near-duplicates, mixing and packing.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to the tables of a folder. Nothing else in the library needs this
package.
"""
