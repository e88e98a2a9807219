"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* Every input row is treated as a document, even if its id is null or duplicated.
* Null text is treated as an empty string, and texts are always processed in full.
* Other columns pass through unchanged, unless overwritten by an output column of the same name.
* Empty input produces an empty result with the normal output schema.
"""

from quarterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
