"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package.
"""

from tickloom.execution import register_module_by_value

register_module_by_value(__name__)
