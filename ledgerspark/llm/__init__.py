"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module; see ``README.md`` in this directory
for the list. The rest of the library does not depend on this package.
"""
