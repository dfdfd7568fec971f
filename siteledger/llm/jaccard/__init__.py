"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence class with a single representative.
2. ``screening`` prunes documents whose prefix contains only shingles unique to that document.
3. ``signatures`` indexes the other prefixes: rare shingles singly, frequent ones in combinations.
4. ``verification`` compares the sets that share a signature, in tiles of bounded size.
"""

from siteledger.llm.jaccard.join import JaccardJoin, drop_near_duplicates

__all__ = ["JaccardJoin", "drop_near_duplicates"]
