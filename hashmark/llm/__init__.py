"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication, packing and storage.

Nothing else in the library depends on this package.
"""

from hashmark.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
