"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction applies one gadget per merge (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). Each word matches exactly one path, so encoding searches for that path
instead of applying merges to the text.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence

NO_TOKEN = -1


class TokenAutomaton:
    """BPE tokenisation DFA, stored as a transition table with compressed rows.

    All transitions on a token lead to the same state, so states are identified by the last token.
    The table is nearly full, so each row stores only the column ranges with no transition.
    """

    def __init__(self, vocab: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        """Compile the DFA from each token's bytes and rank-ordered (left, right, merged) merges."""
        byte_tokens = [
            token for token, token_bytes in enumerate(vocab) if len(token_bytes) == 1
        ]
        if len(byte_tokens) != 256:
            raise ValueError("the vocabulary needs one token for each byte")
        self.lengths = [len(token_bytes) for token_bytes in vocab]
        self.columns, gap_ends = _lay_out_columns(len(vocab), byte_tokens, merges)
        gaps = _apply_gadgets(byte_tokens, merges, self.columns, gap_ends)

        self.gaps = array("H" if len(vocab) < 2**16 else "I")
        self.rows = [0]
        for token in range(len(vocab)):
            self.gaps.extend(gaps.get(token, ()))
            self.rows.append(len(self.gaps))
        self._index_labels({vocab[token]: token for token in gaps})

    def _index_labels(self, token_ids: dict[bytes, int]) -> None:
        """Build a trie for looking up the tokens that match at a position, longest first."""
        self.trie, self.longest, self.shorter = (
            {},
            [NO_TOKEN],
            [NO_TOKEN] * len(self.lengths),
        )
        for token_bytes, token in sorted(token_ids.items()):
            node = 0
            for byte in token_bytes:
                parent = node
                node = self.trie.setdefault(node << 8 | byte, len(self.longest))
                if node == len(self.longest):
                    self.longest.append(self.longest[parent])
            self.shorter[token], self.longest[node] = self.longest[node], token

    def path(self, word: bytes) -> list[int]:
        """Tokenise a word. Backtracking is linear because only one path reaches each position."""
        gaps = self.gaps
        rows = self.rows
        columns = self.columns
        lengths = self.lengths
        get_child = self.trie.get
        shorter = self.shorter
        end = len(word)
        tokens, position = [], 0
        while position < end:
            node, cursor = 0, position
            while cursor < end and (child := get_child(node << 8 | word[cursor])):
                node, cursor = child, cursor + 1
            token = self.longest[node]
            while tokens:
                state = tokens[-1]
                if token == NO_TOKEN:
                    position -= lengths[state]
                    token = shorter[tokens.pop()]
                elif (
                    bisect_right(gaps, columns[token], rows[state], rows[state + 1]) & 1
                ):
                    token = shorter[token]
                else:
                    break
            tokens.append(token)
            position += lengths[token]
        return tokens


def _lay_out_columns(
    vocab_size: int, byte_tokens: list[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's column and the end of the column range removed by each merge's gadget.

    A merged token inherits the transitions on its left token. Each token is therefore followed by
    its right extensions, latest merge first, so it forms a contiguous range with all the extensions
    that later merges create.
    """
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if merged in known_tokens or not known_tokens.issuperset((left, right)):
            raise ValueError("each merge must make a new token from two earlier ones")
        known_tokens.add(merged)

    subtree_sizes = defaultdict(lambda: 1)
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    columns = [0] * vocab_size
    ends = {}
    next_column = 0
    for token in byte_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
        ends[token] = next_column
    gap_ends = []
    for left, right, merged in merges:
        gap_ends.append(ends[right])
        ends[merged] = ends[left]
        columns[merged] = ends[left] = ends[left] - subtree_sizes[merged]
    return columns, gap_ends


def _apply_gadgets(
    byte_tokens: list[int],
    merges: Sequence[tuple[int, int, int]],
    columns: list[int],
    gap_ends: list[int],
) -> dict[int, tuple[int, ...]]:
    """Map each reachable token to the bounds of the column ranges missing from its state.

    The initial DFA has one state that loops on every byte. Each gadget adds a transition on the
    merged token alongside every (left, right) path, then redirects left to a copy of its target
    state that has no transition on right.
    """
    gaps = dict.fromkeys(byte_tokens, ())
    for (left, right, merged), end in zip(merges, gap_ends):
        start = columns[right]
        if left not in gaps or right not in gaps or bisect_right(gaps[left], start) & 1:
            continue
        gaps[merged], bounds = gaps[right], gaps[left]
        low = bisect_left(bounds, start)
        high = bisect_right(bounds, end)
        start_bound = () if low & 1 else (start,)
        end_bound = () if high & 1 else (end,)
        gaps[left] = bounds[:low] + start_bound + end_bound + bounds[high:]
    return gaps
