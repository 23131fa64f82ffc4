"""SimHash fingerprints of word windows, and join keys for searching within a Hamming radius."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BLOCKS, BLOCK_BITS = 4, 16
# Within this radius at least one block matches, so a fingerprint needs only its own blocks as keys.
EXACT_RADIUS = N_BLOCKS - 1
_WORDS_PER_LAYER = 12


def with_fingerprints(
    windows: DataFrame, max_size: int, ordered: bool = False
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` column to `windows(owner, words, start, size)`.

    `words` holds 64-bit hashes. A window covers `size` of them from `start`, and `size` must be
    odd. Each fingerprint bit is the majority value of that bit in the window. All 64 bits are
    counted at once by layers of bitwise full adders, which Spark compiles to straight-line code.

    If `ordered`, each hash is rotated by its position in the window. Windows are then similar only
    if they have the same words in the same positions, and a repeated word cannot dominate the
    fingerprint. Any other columns are preserved.
    """
    size, start = F.col("size"), F.col("start")
    passthrough_cols = [name for name in windows.columns if name != "owner"]
    # Bias the counters so that they carry into the top bit exactly when a majority is reached.
    top_bit = max_size.bit_length() - 1
    bias = F.lit(1 << top_bit) - F.shiftright(size + 1, 1)
    digits = [[-F.getbit(bias, F.lit(bit)).cast("long")] for bit in range(top_bit)] + [
        []
    ]
    remaining = list(range(max_size))

    while remaining or any(len(terms) > 1 for terms in digits):
        for offset in remaining[:_WORDS_PER_LAYER]:
            word = F.when(size > offset, F.get("words", start + offset))
            if ordered and offset:
                word = F.shiftleft(word, offset).bitwiseOR(
                    F.shiftrightunsigned(word, 64 - offset)
                )
            digits[0].append(F.coalesce(word, F.lit(0)))
        del remaining[:_WORDS_PER_LAYER]
        names = [
            [f"d{bit}_{n}" for n in range(len(terms))]
            for bit, terms in enumerate(digits)
        ]
        terms = (
            term.alias(name)
            for group in zip(digits, names)
            for term, name in zip(*group)
        )
        owner = _force_codegen_split(F.col("owner")).alias("owner")
        windows = windows.select(owner, *passthrough_cols, *terms)
        digits = _carry_save_layer(
            [[F.col(name) for name in group] for group in names], finish=not remaining
        )
    return windows.select(
        "owner", *passthrough_cols, digits[top_bit][0].alias("fingerprint")
    )


def with_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Explode `windows(fingerprint, size, ...)` to one join `key` per mask in `block_masks`.

    Two fingerprints within `radius` bits share a key if one is expanded with that radius and the
    other with `EXACT_RADIUS`. Windows of different sizes never share a key.
    """
    masks_by_block = enumerate(block_masks(radius))
    flips = [
        block << BLOCK_BITS | mask for block, masks in masks_by_block for mask in masks
    ]
    shift = F.shiftright("flip", BLOCK_BITS) * BLOCK_BITS
    shifted = F.call_function("shiftrightunsigned", F.col("fingerprint"), shift)
    block = shifted.bitwiseAND((1 << BLOCK_BITS) - 1).bitwiseXOR(F.col("flip"))
    key = block + F.shiftleft(F.col("size") * N_BLOCKS, BLOCK_BITS)
    return (
        windows.withColumn("flip", F.explode(F.lit(flips)))
        .withColumn("key", key)
        .drop("flip")
    )


def block_masks(radius: int) -> list[list[int]]:
    """Return the bit-flip masks to probe for each block (Norouzi, Punjani and Fleet, 2012).

    `radius + 1` bit differences are split into per-block quotas. By the pigeonhole principle, a
    fingerprint within the radius has fewer differences than the quota in at least one block.
    """
    quotas = (len(range(block, radius + 1, N_BLOCKS)) for block in range(N_BLOCKS))
    bits = [1 << bit for bit in range(BLOCK_BITS)]
    return [
        [sum(flips) for n in range(quota) for flips in combinations(bits, n)]
        for quota in quotas
    ]


def _carry_save_layer(digits: list[list[Column]], finish: bool) -> list[list[Column]]:
    """Apply one adder layer, reducing every three terms of a digit to a sum and a carry."""
    reduced = [[] for _ in range(len(digits) + 1)]
    for bit, terms in enumerate(digits):
        use_half_adder = (
            finish and len(terms) == 2 and all(len(low) < 2 for low in digits[:bit])
        )
        if use_half_adder:
            terms = [*terms, F.lit(0)]
        for a, b, c in zip(terms[0::3], terms[1::3], terms[2::3]):
            reduced[bit].append(a.bitwiseXOR(b).bitwiseXOR(c))
            reduced[bit + 1].append(
                a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(c))
            )
        reduced[bit] += map(_force_codegen_split, terms[len(terms) // 3 * 3 :])
    return reduced[:-1]


def _force_codegen_split(column: Column) -> Column:
    """Reference `column` twice without changing its value. Spark generates a separate method for a
    projection that reads each input twice, which keeps methods small enough to JIT-compile.
    """
    return column.bitwiseOR(column)
