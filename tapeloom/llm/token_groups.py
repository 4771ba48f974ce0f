"""Groups of similar token sets stored as their union, and exact Jaccard comparison of groups."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

from tapeloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Maximum size of the matrices multiplied to count overlaps; small enough for exact float32 sums.
_MAX_DENSE_CELLS = 1 << 22


@dataclass(frozen=True)
class TokenGroup:
    """The sorted ``union`` of the members' tokens, with each member's tokens as indices into it.

    Member ``m`` has the indices ``places[offsets[m]:offsets[m + 1]]``. ``sizes[m]`` also counts
    tokens unique to that set, which are not stored. The member represents ``copies[m]`` documents.
    """

    union: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    doc_ids: np.ndarray
    digests: Sequence[bytes]

    SCHEMA = (
        "struct<union: binary, places: binary, offsets: binary, sizes: binary, copies: binary, "
        "doc_ids: binary, digests: array<binary>>"
    )

    @classmethod
    def of(cls, members: Sequence[Mapping[str, Any]]) -> "TokenGroup":
        """Build from rows with ``tokens``, ``n_shingles``, ``copies``, ``doc_id``, ``digest``."""
        token_sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
        union, token_indices = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        sizes, copies, doc_ids = (
            np.array([member[name] for member in members], np.int64)
            for name in ("n_shingles", "copies", "doc_id")
        )
        offsets = lengths_to_offsets([len(tokens) for tokens in token_sets])
        digests = [member["digest"] for member in members]
        return cls(
            union,
            token_indices.astype(np.int32),
            offsets,
            sizes,
            copies,
            doc_ids,
            digests,
        )

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> "TokenGroup":
        """Deserialize a group from the output of :meth:`to_row`."""
        arrays = {
            name: np.frombuffer(value, np.int32 if name == "places" else np.int64)
            for name, value in row.items()
            if name != "digests"
        }
        return cls(**arrays, digests=row["digests"])

    def to_row(self) -> dict[str, Any]:
        """Serialize the group to a row matching :attr:`SCHEMA`."""
        fields = vars(self).items()
        return {
            name: value if name == "digests" else value.tobytes()
            for name, value in fields
        }

    def reaching(self, shared_indices: np.ndarray, min_percent: int) -> np.ndarray:
        """Return the members with at least ``min_percent`` of their tokens in ``shared_indices``.

        A member's overlap with another group's union is an upper bound on its overlap with any set
        in that group, so the remaining members cannot meet the similarity threshold.
        """
        is_shared = np.zeros(len(self.union), bool)
        is_shared[shared_indices] = True
        upper_bounds = segment_sums(is_shared[self.places], self.offsets)
        return np.flatnonzero(100 * upper_bounds >= min_percent * self.sizes)

    def incidence(self, members: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Build a binary incidence matrix of the given members (rows) and tokens (columns)."""
        columns = np.full(len(self.union), len(token_indices))
        columns[token_indices] = np.arange(len(token_indices))
        lengths = np.diff(self.offsets)[members]
        member_tokens = self.places[concat_ranges(self.offsets[members], lengths)]
        matrix = np.zeros((len(members), len(token_indices) + 1), np.float32)
        matrix[np.repeat(np.arange(len(members)), lengths), columns[member_tokens]] = 1
        return matrix[:, :-1]


def summarize_links(
    left: TokenGroup, right: TokenGroup, min_percent: int
) -> Iterator[tuple[bytes, int, int, int]]:
    """Aggregate similarity links between two groups, or within one, into a row per linked member.

    Each row holds the member's digest and id, the minimum id in its connected component under these
    links, and the number of documents it is linked to. Individual pairs never leave the task.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.union, right.union, True, return_indices=True
    )
    queries = left.reaching(left_indices, min_percent)
    if not len(queries):
        return
    candidates = right.reaching(right_indices, min_percent)
    overlaps = np.zeros((len(queries), len(candidates)), np.int64)
    chunk_size = max(1, _MAX_DENSE_CELLS // max(overlaps.shape))
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        left_matrix = left.incidence(queries, left_indices[chunk])
        overlaps += (
            left_matrix @ right.incidence(candidates, right_indices[chunk]).T
        ).astype(np.int64)
    union_sizes = left.sizes[queries, None] + right.sizes[candidates] - overlaps
    is_similar = 100 * overlaps >= min_percent * union_sizes
    adjacency = (
        is_similar & (queries[:, None] != candidates) if left is right else is_similar
    )
    labels = _propagate_min_labels(
        is_similar, left.doc_ids[queries], right.doc_ids[candidates]
    )
    yield from _iter_member_summaries(
        left, queries, labels[0], adjacency @ right.copies[candidates]
    )
    if left is not right:
        yield from _iter_member_summaries(
            right, candidates, labels[1], left.copies[queries] @ adjacency
        )


def _propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label between adjacent rows and columns until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(0, initial=sentinel),
        )
        new_labels = np.minimum(
            row_labels,
            np.where(adjacency, col_labels, sentinel).min(1, initial=sentinel),
        )
        if np.array_equal(new_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_labels


def _iter_member_summaries(
    group: TokenGroup, members: np.ndarray, labels: np.ndarray, n_links: np.ndarray
) -> Iterator[tuple[bytes, int, int, int]]:
    for member, label, count in zip(
        members.tolist(), labels.tolist(), n_links.tolist()
    ):
        if count:
            yield group.digests[member], int(group.doc_ids[member]), label, count
