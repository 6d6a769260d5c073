"""Pure-Python, cell-by-cell reference implementations of cloud masks and patches (connected components)."""

import math
from itertools import product

from fieldseries.plans.masks import MaskRules


def square(low: int, high: int) -> list[tuple[int, int]]:
    return list(product(range(low, high + 1), repeat=2))


def disc_offsets(radius: int) -> list[tuple[int, int]]:
    return [
        (dx, dy)
        for dx, dy in square(-radius, radius)
        if dx * dx + dy * dy <= radius * radius
    ]


def reference_mask(cells: dict, azimuth: float | None, rules: MaskRules) -> list[tuple]:
    cloud = {cell for cell, bands in cells.items() if "probability" in bands}
    dark = {cell for cell, bands in cells.items() if "b8" in bands}
    cloudy_blocks = {(x // 5, y // 5) for x, y in cloud}
    angle, steps = (
        (0, 0) if azimuth is None else (math.radians(90 - azimuth), rules.shadow_blocks)
    )
    ray_offsets = [
        (round(k * math.cos(angle)), round(k * math.sin(angle)))
        for k in range(steps + 1)
    ]
    shadow = {
        (x, y)
        for x, y in dark
        if any((x // 5 + dx, y // 5 + dy) in cloudy_blocks for dx, dy in ray_offsets)
    }
    clear = cells.keys() - cloud - shadow
    erosion_kernel = disc_offsets(rules.speck_cells)
    dilation_kernel = disc_offsets(rules.margin_cells)
    eroded = {
        (x, y)
        for x, y in cloud | shadow
        if not any((x + dx, y + dy) in clear for dx, dy in erosion_kernel)
    }
    masked = {(x + dx, y + dy) for x, y in eroded for dx, dy in dilation_kernel}
    return [
        (1, *cell, cell in cloud, cell in dark, cell in shadow, cell in masked)
        for cell in sorted(cells)
    ]


def reference_patches(cells: set, marked_cells: set) -> list[tuple]:
    patches, unvisited = [], set(cells)
    while unvisited:
        patch = [unvisited.pop()]
        for x, y in patch:
            neighbours = unvisited & {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)}
            unvisited -= neighbours
            patch.extend(neighbours)
        xs, ys = zip(*patch)
        patches.append(
            (
                1,
                *min(patch),
                len(patch),
                max(xs),
                min(ys),
                max(ys),
                not marked_cells.isdisjoint(patch),
            )
        )
    return sorted(patches)
