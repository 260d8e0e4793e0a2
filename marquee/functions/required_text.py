"""Extract the literals that any match of a Perl-style regular expression must contain.

Looking these up in an index prefilters the candidates that the pattern has to run on (Cox, "Regular expression
matching with a trigram index", 2012). Unsupported constructs are treated as wildcards, which never drops a match.
"""

import sys
from itertools import product

from pyspark import cloudpickle

from marquee.functions.perl_tokens import GROUP_OPENING_KINDS, tokenise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Wildcard marker for arbitrary text between two required literals.
GAP = "\0"
_MATCH_ANY = frozenset([GAP])
# Beyond this many variants per branch, the index lookups cost more than they save.
_MAX_VARIANTS = 16

# An alternation branch, represented as the set of variants for each of its parts, in order.
_Branch = list[frozenset[str]]


def extract_required_literals(pattern: str) -> list[str]:
    """Return alternatives of ``GAP``-separated literals, at least one of which occurs in every match."""
    group_stack: list[tuple[str, list[_Branch]]] = []
    branches: list[_Branch] = [[]]
    for kind, text in tokenise(pattern):
        branch = branches[-1]
        if kind == "verb":
            return [GAP]
        if kind in GROUP_OPENING_KINDS:
            group_stack.append((kind, branches))
            branches = [[]]
        elif kind == "close":
            group_branches, (group_kind, branches) = branches, group_stack.pop()
            branches[-1].append(
                _MATCH_ANY
                if group_kind in ("look", "condition")
                else _expand_variants(group_branches)
            )
        elif kind == "bar":
            branches.append([])
        elif kind == "count":
            branch[-1] = (
                _MATCH_ANY
                if text.startswith("{0,")
                else frozenset(variant + GAP for variant in branch[-1])
            )
        elif kind == "character":
            branch.append(frozenset(text))
        elif kind not in ("manner", "flags"):
            branch.append(
                frozenset(text[1:-1])
                if kind == "bracket" and text[1:-1].isalnum()
                else _MATCH_ANY
            )
    return sorted(_expand_variants(branches))


def _expand_variants(branches: list[_Branch]) -> frozenset[str]:
    all_variants = set()
    for branch in branches:
        variants = {""}
        for part in branch:
            suffixes = (
                part if len(variants) * len(part) <= _MAX_VARIANTS else _MATCH_ANY
            )
            variants = set(map("".join, product(variants, suffixes)))
        all_variants |= variants
    return frozenset(all_variants)
