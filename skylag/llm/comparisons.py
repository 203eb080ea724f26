"""Compare documents within a size-bounded group in one task, by sketch or by full shingle set.

Both comparisons skip pairs already in the same connected component (the `circle` column). Output
size stays close to input size, regardless of how many pairs are similar.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skylag.llm.odd_sketch import SimilarityConfig
from skylag.llm.tasks import Columns, distinct, flatten_binary_array, lengths_to_offsets

_MAX_PENDING_PAIRS = 2_000_000


def _sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_binary_array(batch["sketch"])[0]
        .view(np.uint64)
        .reshape(batch.num_rows, -1)
    )


def compare_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch, groups: list[slice]
) -> Iterator[Columns]:
    """Yield `doc_id`, `block` and each `other` block with a candidate near-duplicate in its group.

    Compares each row with the rows at offsets 1, 2 and so on, vectorized across all groups.
    """
    sketches = _sketch_matrix(batch)
    sizes, components, blocks = (
        batch[name].to_numpy() for name in ("n_shingles", "circle", "block")
    )
    block_ids, block_idx = np.unique(blocks, return_inverse=True)
    group_ends = np.repeat(
        [group.stop for group in groups], [group.stop - group.start for group in groups]
    )
    rows = np.arange(batch.num_rows)
    encoded_pairs = [np.empty(0, np.int64)]
    num_pending = 0
    for offset in itertools.count(1):
        rows = rows[rows + offset < group_ends[rows]]
        if not rows.size:
            break
        left = rows[components[rows] != components[rows + offset]]
        left_sizes = sizes[left]
        right_sizes = sizes[left + offset]
        left = left[
            similarity.reaches(
                np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
            )
        ]
        left = left[
            similarity.may_link(
                sketches.take(left, axis=0), sketches.take(left + offset, axis=0)
            )
        ]
        encoded_pairs += [
            left * len(block_ids) + block_idx[left + offset],
            (left + offset) * len(block_ids) + block_idx[left],
        ]
        if (num_pending := num_pending + len(left)) > _MAX_PENDING_PAIRS:
            encoded_pairs = [distinct(np.concatenate(encoded_pairs))]
            num_pending = 0
    rows, other_block_idx = np.divmod(
        distinct(np.concatenate(encoded_pairs)), len(block_ids)
    )
    yield batch["doc_id"].take(rows), blocks[rows], block_ids[other_block_idx]


def _merge_verified_components(
    similarity: SimilarityConfig,
    shingle_sets: list[np.ndarray],
    sketches: np.ndarray,
    components: np.ndarray,
) -> None:
    """Merge `components` in place by exact Jaccard similarity, keeping the smallest id."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    doc_shingle_ids = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    in_current_doc = np.zeros(len(unique_shingles), np.int32)
    for row in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(components[:row] != components[row])
        candidates = candidates[
            similarity.may_link(sketches[candidates], sketches[row])
        ]
        in_current_doc[doc_shingle_ids[row]] = 1
        # Start with a small chunk, because one match lets us skip the rest of that component.
        chunk_size = 8
        while candidates.size:
            chunk, candidates, chunk_size = (
                candidates[:chunk_size],
                candidates[chunk_size:],
                4 * chunk_size,
            )
            is_shared = in_current_doc.take(
                np.concatenate([doc_shingle_ids[candidate] for candidate in chunk])
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[chunk])[:-1]
            )
            matches = chunk[
                similarity.reaches(
                    intersection_sizes, sizes[row] + sizes[chunk] - intersection_sizes
                )
            ]
            if matches.size:
                merged_ids = np.append(components[matches], components[row])
                components[np.isin(components, merged_ids)] = merged_ids.min()
                candidates = candidates[components[candidates] != components[row]]
        in_current_doc[doc_shingle_ids[row]] = 0


def compare_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch, groups: list[slice]
) -> Iterator[Columns]:
    """Yield (`circle`, `smaller`) component id pairs connected by verified matches in a group."""
    sketches = _sketch_matrix(batch)
    old_components = batch["circle"].to_numpy()
    new_components = old_components.copy()
    for group in groups:
        shingle_sets = [
            similarity.shingles(text) for text in batch["text"][group].to_pylist()
        ]
        _merge_verified_components(
            similarity, shingle_sets, sketches[group], new_components[group]
        )
    yield old_components[old_components != new_components], new_components[
        old_components != new_components
    ]
