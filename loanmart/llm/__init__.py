"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from loanmart.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
