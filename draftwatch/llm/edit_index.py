"""Find passages within a small word-level edit distance of indexed items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the current symbol, and a random bit that depends on the step and the symbol decides
whether to advance. Two walks misaligned by an edit realign by chance, so a small edit distance
becomes a small Hamming distance. A few sampled steps of a walk therefore form a locality-sensitive
hash key that near-duplicates often share. Walks and samples are added until recall hits the target.

Word ids start at 1, and 0 is reserved for out-of-vocabulary words.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np

from draftwatch.llm.tasks import lengths_to_offsets, concat_ranges

# Each item is covered by windows of the largest width that does not exceed its length.
WINDOW_WIDTHS = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    12,
    15,
    18,
    22,
    27,
    33,
    41,
    51,
    64,
    80,
    100,
)
KEYS_PER_WALK, STEPS_PER_KEY = 8, 4
# Number of synthetic copies, each with the maximum allowed edits, used to measure recall per width.
NUM_TRIALS = 300
# Number of embedding symbols held in memory at once.
SYMBOLS_PER_BLOCK = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Match(NamedTuple):
    """The passage of a text that is closest to an item. ``end`` is an exclusive word offset."""

    text: int
    item: int
    edits: int
    end: int


class EditIndex:
    """A locality-sensitive hash index over items, each a non-empty list of words."""

    def __init__(
        self, items: list[list[str]], max_edit_percent: int, target_recall: float
    ):
        vocabulary = dict.fromkeys(word for item in items for word in item)
        self._numbers = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        self._items = [self.number_words(item) for item in items]
        self._allowed = np.array(
            [len(item) * max_edit_percent // 100 for item in items]
        )
        items_by_width = defaultdict(dict)
        for item_idx, item in enumerate(self._items):
            items_by_width[max(width for width in WINDOW_WIDTHS if width <= len(item))][
                item_idx
            ] = item
        self.tables = [
            WindowHashTables(width, group, self._allowed, target_recall)
            for width, group in sorted(items_by_width.items())
        ]

    def number_words(self, words: list[str]) -> np.ndarray:
        return np.fromiter(
            map(self._numbers.get, words, repeat(0)), np.uint64, len(words)
        )

    def search(self, texts: list[np.ndarray]) -> Iterator[Match]:
        """Yield matches in word id arrays, verifying each hash collision by exact edit distance."""
        batch = TextBatch(texts)
        for tables in self.tables:
            collisions = tables.collisions(batch).tolist()
            for (text_idx, item_idx), rows in groupby(
                collisions, key=lambda row: row[:2]
            ):
                word_ids, max_edits = self._items[item_idx].tolist(), int(
                    self._allowed[item_idx]
                )
                starts = [start for _, _, start in rows]
                edits, end = min(
                    find_closest_passage(
                        word_ids, texts[text_idx][low:high].tolist(), low
                    )
                    for low, high in _merge_candidate_regions(
                        starts, 2 * max_edits, len(word_ids) + 2 * max_edits
                    )
                )
                if edits <= max_edits:
                    yield Match(text_idx, item_idx, edits, end)


class TextBatch:
    """The concatenated word ids of several texts, with text offsets and bigram hashes."""

    def __init__(self, texts: list[np.ndarray]):
        self.words = np.concatenate(texts)
        self.bounds = lengths_to_offsets(np.array([len(text) for text in texts]))
        self.pairs = _bigram_hashes(self.words)


class WindowHashTables:
    """Hash tables for all item windows of one width, with enough walks for the target recall."""

    def __init__(
        self,
        width: int,
        items: dict[int, np.ndarray],
        max_edits: np.ndarray,
        target_recall: float,
    ):
        self.width = width
        self._places = np.array(
            [
                (item_idx, offset)
                for item_idx, item in items.items()
                for offset in sorted(
                    {*range(0, len(item) - width, width), len(item) - width}
                )
            ]
        )
        windows = np.array(
            [items[item_idx][start : start + width] for item_idx, start in self._places]
        )

        # A near-duplicate has a window with at most the average edits per window, and each edit
        # changes at most two bigrams. Windows with too few known bigrams can skip embedding.
        window_edits = max(
            max_edits[item_idx] // (len(item) // width)
            for item_idx, item in items.items()
        )
        self._least_known_pairs = width - 1 - 2 * window_edits
        bigrams = np.concatenate([_bigram_hashes(item) for item in items.values()])
        self._known_pairs = np.zeros(1 << (32 * len(bigrams)).bit_length(), bool)
        self._known_pairs[bigrams & (len(self._known_pairs) - 1)] = True

        rng = np.random.default_rng(width)
        source_indices = rng.choice(list(items), NUM_TRIALS)
        trials = TextBatch(
            [_apply_random_edits(items[i], max_edits[i], rng) for i in source_indices]
        )
        self.walks, self.recall = 0, 0.0
        while self.recall < target_recall:
            self.walks += max(2, self.walks // 2)
            self._draw(windows, rng)
            trial_idx, item_idx, _ = self.collisions(trials).T
            self.recall = (
                len(np.unique(trial_idx[item_idx == source_indices[trial_idx]]))
                / NUM_TRIALS
            )

    def collisions(self, batch: TextBatch) -> np.ndarray:
        """Return hash collisions as sorted (text index, item index, estimated item start) rows."""
        text_indices, starts = self._promising_windows(batch)
        candidates = [np.empty((0, 3), np.int64)]
        block_size = max(1, SYMBOLS_PER_BLOCK // self._coins.size)
        for i in range(0, len(starts), block_size):
            text_idx = text_indices[i : i + block_size]
            start = starts[i : i + block_size]
            positions = start[:, None] + np.arange(self.width)
            in_bounds = positions < batch.bounds[text_idx + 1, None]
            keys = self._hash(
                batch.words.take(positions, mode="clip") * in_bounds
            ).ravel()
            low = np.searchsorted(self._keys, keys)
            hits = np.flatnonzero(self._keys.take(low, mode="clip") == keys)
            bucket_sizes = np.searchsorted(self._keys, keys[hits], "right") - low[hits]
            text_window = np.repeat(hits // (self.walks * KEYS_PER_WALK), bucket_sizes)
            pairs = np.unique(
                text_window * len(self._places)
                + self._owners[concat_ranges(low[hits], bucket_sizes)]
            )
            text_window, item_window = np.divmod(pairs, len(self._places))
            item_idx, offset = self._places[item_window].T
            item_start = (
                start[text_window] - batch.bounds[text_idx[text_window]] - offset
            )
            candidates.append(
                np.column_stack([text_idx[text_window], item_idx, item_start])
            )
        return np.unique(np.concatenate(candidates), axis=0)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of symbols indexed by step, walk and window.

        A walk takes two steps per word on average and stops advancing at the last word.
        """
        symbols = _mix_hash(windows + np.uint64(1)).ravel()
        position = np.tile(np.arange(len(windows)) * self.width, (self.walks, 1))
        last_position = position + self.width - 1
        embeddings = np.empty((*self._coins.shape, len(windows)), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embeddings[step] = symbols.take(position)
            position += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0
            np.minimum(position, last_position, out=position)
        return embeddings

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of hash keys per window, each computed from sampled steps of one walk."""
        walk_indices = np.arange(self.walks).repeat(KEYS_PER_WALK)
        sampled = self.embed(windows)[self._sampled_steps, walk_indices]
        return (sampled * self._key_weights[..., None]).sum(axis=0).T

    def _draw(self, windows: np.ndarray, rng: np.random.Generator) -> None:
        num_steps = 2 * self.width
        shape = (STEPS_PER_KEY, self.walks * KEYS_PER_WALK)
        self._coins = (
            rng.integers(2**64, size=(num_steps, self.walks), dtype=np.uint64) | 1
        )
        self._key_weights = rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        self._sampled_steps = rng.integers(num_steps, size=shape)
        blocks = np.array_split(
            windows, 1 + len(windows) * self._coins.size // SYMBOLS_PER_BLOCK
        )
        keys = np.concatenate([self._hash(block) for block in blocks]).ravel()
        order = np.argsort(keys, kind="stable")
        self._keys, self._owners = keys[order], (order // shape[1]).astype(np.int32)

    def _promising_windows(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and starts of windows with enough known bigrams inside their text."""
        is_known = self._known_pairs.take(batch.pairs & (len(self._known_pairs) - 1))
        prefix_sums = np.cumsum(np.pad(is_known, (1, self.width)), dtype=np.int32)
        num_words = len(batch.words)
        known_counts = (
            prefix_sums[self.width - 1 :][:num_words] - prefix_sums[:num_words]
        )
        starts = np.flatnonzero(known_counts >= self._least_known_pairs)
        text_indices = np.searchsorted(batch.bounds, starts, "right") - 1
        last_positions = (
            np.minimum(starts + self.width, batch.bounds[text_indices + 1]) - 1
        )
        is_candidate = (
            prefix_sums[last_positions] - prefix_sums[starts] >= self._least_known_pairs
        )
        return text_indices[is_candidate], starts[is_candidate]


def find_closest_passage(
    item: list[int], text: list[int], offset: int = 0
) -> tuple[int, int]:
    """Return the edit distance and end position of the passage of ``text`` closest to ``item``.

    Uses the bit-vector algorithm of Myers (1999). Positions start at ``offset``, and ties go to
    the earliest end.
    """
    masks = defaultdict(int)
    for position, word in enumerate(item):
        masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = len(item) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    edits = len(item)
    best = edits, offset
    for end, word in enumerate(text, offset + 1):
        match_mask = masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) & full_mask
        horizontal_neg = vertical_pos & diagonal_zero
        edits += (horizontal_pos >> high_bit) - (horizontal_neg >> high_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if edits < best[0]:
            best = edits, end
    return best


def _merge_candidate_regions(
    starts: list[int], before: int, after: int
) -> list[list[int]]:
    """Build an interval around each of the ascending ``starts`` and merge any overlaps."""
    regions: list[list[int]] = []
    for start in starts:
        if regions and start - before <= regions[-1][1]:
            regions[-1][1] = start + after
        else:
            regions.append([max(0, start - before), start + after])
    return regions


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random deletions and out-of-vocabulary substitutions or insertions."""
    parts = [[word] for word in item.tolist()]
    for position in rng.choice(len(item), num_edits, replace=False):
        parts[position] = ([], [0], [*parts[position], 0])[rng.integers(3)]
    return np.array([word for part in parts for word in part], np.uint64)


def _bigram_hashes(word_ids: np.ndarray) -> np.ndarray:
    hashes = (word_ids[:-1] * _ODD_MULTIPLIER + word_ids[1:]) * _ODD_MULTIPLIER
    return (hashes >> np.uint64(32)).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return (values ^ values >> np.uint64(32)) * _ODD_MULTIPLIER
