"""Text corpus preparation for language model training: filtering, deduplication, mixing, alignment and packing.

Nothing else in the library depends on this subpackage.
"""

from cardrisk.session import register_pickle_by_value

register_pickle_by_value(__name__)
