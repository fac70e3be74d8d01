"""Operators that turn a text corpus into training data. Nothing else in the library depends on them."""

from tarnflow.session import register_module_by_value

register_module_by_value(__name__)
