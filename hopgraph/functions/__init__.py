"""Column functions: text parsing, arrays, conditional choice and wiki link extraction.

All of them build JVM expressions, so they stay inside whole-stage code generation.
"""

from hopgraph.functions.arrays import concat_arrays, concat_distinct_arrays, empty_string_array, to_array
from hopgraph.functions.choice import if_else, typed_null
from hopgraph.functions.links import LINK_PATTERN, extract_all, wiki_links

__all__ = [
    "LINK_PATTERN",
    "concat_arrays",
    "concat_distinct_arrays",
    "empty_string_array",
    "extract_all",
    "if_else",
    "to_array",
    "typed_null",
    "wiki_links",
]
