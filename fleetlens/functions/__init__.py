"""Column expressions (``Column -> Column``) shared by every job; all run JVM-side.

``text``: identifiers, hashes, blanks and numbers written as text.
``time``: ISO instants and Brasília wall-clock derivations.
``domain``: vocabularies and classifications (risk level, alert type, heavy vehicle...).
"""

from . import domain, text, time

__all__ = ["domain", "text", "time"]
