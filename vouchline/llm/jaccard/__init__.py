"""Jaccard similarity self-join of texts on their word n-grams (*shingles*).

``chosen_path`` generates candidate clusters, ``verification`` compares the candidates exactly, and ``join`` groups
the linked documents into similarity classes. Throughout the package, a *node* is the key of one distinct text.
"""

from vouchline.llm.jaccard.join import drop_near_duplicates, similarity_classes
from vouchline.llm.jaccard.settings import JoinSettings

__all__ = ["JoinSettings", "drop_near_duplicates", "similarity_classes"]
