"""NumPy forward and backward passes that a Spark task runs on one mini-batch of images.

Callers pass tensors of ``(image, y, x, channel)``. Layers use a planar ``(y, channel, x, image)`` layout, in which
patches and pooling inputs are long contiguous runs of memory even with few channels. Spark distributes the images
across tasks; see ``network_training`` and ``network``.
"""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import as_strided

# Zero padding for each kind of 3 x 3 convolution.
_CONV_PADDING = {"conv_valid": 0, "conv_same": 1}

# Convolution output is computed in strips of about this many values (before pooling) so that each fits in cache.
_STRIP_VALUES = 2**17

# Up to this many multiplications, OpenBLAS skips packing its operands, which is several times faster for thin matrices.
_TILE_PRODUCTS = 10**6
_TILE_ROWS, _TILE_COLUMNS = 6, 64

# With a transposed operand, OpenBLAS skips packing only if the result has at most this many values.
_SMALL_WEIGHT_COUNT = 1200

_CACHE_LINE_BYTES = 64

# Takes the output gradient, writes the weight and bias gradients in place, and returns the input gradient if requested.
_BackwardFn = Callable[[np.ndarray, np.ndarray, np.ndarray, bool], np.ndarray | None]


@dataclass(frozen=True)
class Layer:
    """A layer specification. Its weights and bias are stored in the network's flat parameter vector."""

    kind: str
    activation: str = "none"
    shape: tuple[int, ...] = ()
    dropout: float = 0.0

    @property
    def weight_count(self) -> int:
        return math.prod(self.shape) if self.shape else 0

    @property
    def bias_count(self) -> int:
        return self.shape[-1] if self.shape else 0


def keep_scratch_memory() -> None:
    """Stop the C allocator from releasing each mini-batch's memory to the OS. Reusing it can halve a task's runtime.

    glibc retains freed memory in proportion to the largest block freed so far, up to 32 MB.
    """
    np.empty(31 * 2**20, np.uint8)


def unpack(
    layers: Sequence[Layer], parameters: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of each layer's weights and bias in a flat parameter vector."""
    views, start = [], 0
    for layer in layers:
        bias_start = start + layer.weight_count
        end = bias_start + layer.bias_count
        views.append(
            (
                parameters[start:bias_start].reshape(layer.shape or 0),
                parameters[bias_start:end],
            )
        )
        start = end
    return views


def forward(
    layers: Sequence[Layer], parameters: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Run a forward pass without dropout and return the last layer's output for each image."""
    x = _as_planes(_crop_unused_edges(layers, x))
    layer_params = unpack(layers, parameters)
    for index, layer, pool_size in _fused_stages(layers):
        x, _ = _apply_layer(layer, pool_size, *layer_params[index], x, training=False)
    return _as_tensors(x)


def gradient(
    layers: Sequence[Layer],
    parameters: np.ndarray,
    x: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy for a network that ends in softmax, with dropout applied."""
    x = _as_planes(_crop_unused_edges(layers, x))
    layer_params = unpack(layers, parameters)
    tape = []
    for index, layer, pool_size in _fused_stages(layers):
        y, backward = _apply_layer(
            layer, pool_size, *layer_params[index], x, training=True
        )
        dropout_mask = None
        if layer.dropout:
            keep_mask = (
                rng.random(_as_tensors(y).shape, dtype=np.float32) >= layer.dropout
            )
            dropout_mask = np.ascontiguousarray(_as_planes(keep_mask)) / y.dtype.type(
                1 - layer.dropout
            )
        tape.append((index, layer, y, dropout_mask, backward))
        x = y if dropout_mask is None else y * dropout_mask

    delta = (x - np.eye(x.shape[1], dtype=x.dtype)[labels]) / len(labels)
    # Flush tiny gradients from confident predictions to zero: they cannot move a weight, and subnormals slow matmuls.
    delta[abs(delta) < np.finfo(delta.dtype).eps ** 2] = 0
    grads = np.empty_like(parameters)
    layer_grads = unpack(layers, grads)
    for index, layer, y, dropout_mask, backward in reversed(tape):
        if dropout_mask is not None:
            delta *= dropout_mask
        if layer.activation == "relu" and layer.kind not in _CONV_PADDING:
            delta *= y > 0
        delta = backward(delta, *layer_grads[index], index > 0)
    return grads


def scale_pixels(pixels: np.ndarray) -> np.ndarray:
    """Scale byte tensors to [0, 1], stored in the planar memory order that the layers read."""
    planes = np.ascontiguousarray(_as_planes(pixels)).astype(np.float32)
    planes /= 255
    return _as_tensors(planes)


def _as_planes(x: np.ndarray) -> np.ndarray:
    return x.transpose(1, 3, 2, 0) if x.ndim == 4 else x


def _as_tensors(x: np.ndarray) -> np.ndarray:
    return x.transpose(3, 0, 2, 1) if x.ndim == 4 else x


def _crop_unused_edges(layers: Sequence[Layer], x: np.ndarray) -> np.ndarray:
    """Crop trailing rows and columns that only feed the odd edges discarded by pooling."""
    if x.ndim != 4 or any(
        layer.kind == "conv_same" or layer.dropout for layer in layers
    ):
        return x
    margin, stride = 0, 1
    for layer in layers:
        margin += 2 * stride if layer.kind == "conv_valid" else 0
        stride *= 2 if layer.kind == "max_pool" else 1
    height, width = (size - (size - margin) % stride for size in x.shape[1:3])
    return x[:, :height, :width]


def _fused_stages(layers: Sequence[Layer]) -> Iterator[tuple[int, Layer, int]]:
    """Yield ``(index, layer, pool_size)`` for each stage. A pool size of 1 means no fused pooling.

    A convolution is fused with the max pooling after it. Bias and ReLU are monotonic, so only the maxima need them.
    """
    index = 0
    while index < len(layers):
        layer = layers[index]
        next_layer = layers[min(index + 1, len(layers) - 1)]
        can_fuse = (
            layer.kind in _CONV_PADDING
            and layer.activation != "softmax"
            and not layer.dropout
        )
        if can_fuse and (next_layer.kind, next_layer.activation) == (
            "max_pool",
            "none",
        ):
            yield index, replace(layer, dropout=next_layer.dropout), 2
            index += 2
        else:
            yield index, layer, 1
            index += 1


def _apply_layer(
    layer: Layer,
    pool_size: int,
    weights: np.ndarray,
    bias: np.ndarray,
    x: np.ndarray,
    training: bool,
) -> tuple[np.ndarray, _BackwardFn]:
    if layer.kind == "max_pool":
        y, backward = _max_pool(x)
    elif layer.kind == "dense":
        y, backward = _dense(x, weights, bias)
    else:
        y, backward = _convolve(x, weights, bias, layer, pool_size, training)
    if layer.activation == "relu" and layer.kind not in _CONV_PADDING:
        np.maximum(y, np.zeros_like(y[:1]), out=y)
    elif layer.activation == "softmax":
        y = np.exp(y - y.max(axis=1, keepdims=True))
        y /= y.sum(axis=1, keepdims=True)
    return y, backward


def _dense(
    x: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    x_flat = (
        x.swapaxes(1, 2).reshape(-1, x.shape[-1]).T
        if x.ndim == 4
        else x.reshape(len(x), -1)
    )

    def backward(
        delta: np.ndarray, grad_w: np.ndarray, grad_b: np.ndarray, needs_grad_x: bool
    ) -> np.ndarray | None:
        delta.sum(axis=0, out=grad_b)
        np.matmul(x_flat.T, delta, out=grad_w)
        if not needs_grad_x:
            return None
        if x.ndim != 4:
            return delta @ weights.T
        return np.ascontiguousarray(
            (weights @ delta.T).reshape(x.swapaxes(1, 2).shape).swapaxes(1, 2)
        )

    return x_flat @ weights + bias, backward


def _max_pool(x: np.ndarray) -> tuple[np.ndarray, _BackwardFn]:
    """Apply 2 x 2 max pooling, dropping an odd last row or column."""
    height = x.shape[0] // 2 * 2
    width = x.shape[2] // 2 * 2
    offset_slices = [
        np.s_[top:height:2, :, left:width:2] for top in (0, 1) for left in (0, 1)
    ]
    windows = np.stack([x[offset_slice] for offset_slice in offset_slices])

    def backward(delta: np.ndarray, *_: object) -> np.ndarray:
        grad_x = np.zeros(x.shape, delta.dtype)
        for offset_slice, max_mask in zip(
            offset_slices, _argmax_mask(windows, windows.max(axis=0))
        ):
            grad_x[offset_slice] = delta * max_mask
        return grad_x

    return windows.max(axis=0), backward


def _argmax_mask(windows: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    """Return a mask of the first maximum in each pooling window, the only position that receives the gradient."""
    max_mask = windows == maxima
    seen = max_mask[0]
    for offset_mask in max_mask[1:]:
        np.greater(offset_mask, seen, out=offset_mask)
        seen = seen | offset_mask
    return max_mask


def _convolve(
    x: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
    layer: Layer,
    pool_size: int,
    training: bool,
) -> tuple[np.ndarray, _BackwardFn]:
    """Apply a 3 x 3 convolution fused with ``pool_size`` x ``pool_size`` max pooling and the layer's ReLU, if any.

    Both the forward and backward passes process one pooling-window offset of one strip at a time.
    """
    padding = _CONV_PADDING[layer.kind]
    has_relu = layer.activation == "relu"
    interior = np.s_[padding : padding + x.shape[0], :, padding : padding + x.shape[2]]
    if padding:
        padded = np.zeros(np.add(x.shape, (2 * padding, 0, 2 * padding, 0)), x.dtype)
        padded[interior] = x
        x = padded
    patches = _extract_patches(x, pool_size)
    kernel = np.ascontiguousarray(weights.reshape(-1, len(bias)).T)
    patches_by_offset = [
        patches[top, left] for top in range(pool_size) for left in range(pool_size)
    ]
    y = _aligned_empty(
        (patches.shape[2], len(bias), patches.shape[4]), np.result_type(x, weights)
    )
    step = max(1, _STRIP_VALUES // (len(patches_by_offset) * y[0].size))
    strips = [slice(top, top + step) for top in range(0, len(y), step)]
    scratch = _aligned_empty(y[:step].shape, y.dtype)
    is_new_max = (
        np.empty((len(patches_by_offset), *y.shape), bool)
        if training and pool_size > 1
        else None
    )
    relu_mask = np.empty(y.shape, bool) if training and has_relu else None
    biases = bias[:, None].repeat(y.shape[2], axis=1)
    zeros = np.zeros(y.shape[1:], y.dtype)
    for strip in strips:
        maxima = _tiled_matmul(kernel, patches_by_offset[0][strip], out=y[strip])
        for offset in range(1, len(patches_by_offset)):
            candidate = _tiled_matmul(
                kernel, patches_by_offset[offset][strip], out=scratch[: len(maxima)]
            )
            if training:
                np.greater(candidate, maxima, out=is_new_max[offset, strip])
            np.maximum(maxima, candidate, out=maxima)
        maxima += biases
        if has_relu:
            np.maximum(maxima, zeros, out=maxima)
            if training:
                np.greater(maxima, 0, out=relu_mask[strip])

    def backward(
        delta: np.ndarray, grad_w: np.ndarray, grad_b: np.ndarray, needs_grad_x: bool
    ) -> np.ndarray | None:
        delta = delta.reshape(y.shape)
        ones = np.ones(y.shape[2], y.dtype)
        row_sums = np.empty(y.shape[:2], y.dtype)
        transpose_buffer = _aligned_empty(scratch.mT.shape, y.dtype)
        grad_w[...] = 0
        if needs_grad_x:
            unpooled = _aligned_empty(
                (pool_size, pool_size * len(y) + 4, *y.shape[1:]), y.dtype
            )
            unpooled[:, :2] = unpooled[:, -2:] = 0
            views = [
                unpooled[left, 2 + top : -2 : pool_size]
                for top in range(pool_size)
                for left in range(pool_size)
            ]
        for strip in strips:
            strip_delta = delta[strip]
            if has_relu:
                strip_delta *= relu_mask[strip].view(np.uint8)
            np.matmul(strip_delta, ones, out=row_sums[strip])
            max_mask = (
                _to_argmax_mask(is_new_max[:, strip]).view(np.uint8)
                if pool_size > 1
                else [1]
            )
            partial_grads = np.empty(
                (len(patches_by_offset), len(strip_delta), *kernel.T.shape), y.dtype
            )
            for offset, offset_patches in enumerate(patches_by_offset):
                grad_conv = scratch[: len(strip_delta)]
                grad_conv[...] = max_mask[offset]
                grad_conv = np.multiply(
                    grad_conv,
                    strip_delta,
                    out=views[offset][strip] if needs_grad_x else grad_conv,
                )
                grad_conv_t = grad_conv.mT
                if weights.size > _SMALL_WEIGHT_COUNT:
                    grad_conv_t = transpose_buffer[: len(strip_delta)]
                    grad_conv_t[...] = grad_conv.mT
                _tiled_matmul(
                    offset_patches[strip], grad_conv_t, out=partial_grads[offset]
                )
            grad_w += partial_grads.reshape(-1, *weights.shape).sum(axis=0)
        row_sums.sum(axis=0, out=grad_b)
        return (
            np.ascontiguousarray(
                _conv_input_gradient(unpooled, weights, x.shape)[interior]
            )
            if needs_grad_x
            else None
        )

    return y.reshape(len(y), len(bias), -1, x.shape[-1]), backward


def _to_argmax_mask(is_new_max: np.ndarray) -> np.ndarray:
    """Convert flags marking each new running maximum into the mask that ``_argmax_mask`` returns, in place."""
    superseded = is_new_max[-1]
    for offset_mask in is_new_max[-2:0:-1]:
        np.greater(offset_mask, superseded, out=offset_mask)
        superseded = superseded | offset_mask
    np.logical_not(superseded, out=is_new_max[0])
    return is_new_max


def _tiled_matmul(a: np.ndarray, b: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``a @ b`` in tiles, where ``b`` is a stack of matrices."""
    (rows, inner_dim), columns = a.shape[-2:], b.shape[-1]
    if rows * inner_dim * columns <= _TILE_PRODUCTS:
        return np.matmul(a, b, out=out)
    tile_width = min(columns, _TILE_COLUMNS)
    tile_height = (
        max(1, _TILE_PRODUCTS // (inner_dim * tile_width * _TILE_ROWS)) * _TILE_ROWS
    )
    for left in range(0, columns, tile_width):
        for top in range(0, rows, tile_height):
            row_slice = slice(top, top + tile_height)
            col_slice = slice(left, left + tile_width)
            np.matmul(
                a[..., row_slice, :],
                b[..., col_slice],
                out=out[..., row_slice, col_slice],
            )
    return out


def _extract_patches(x: np.ndarray, pool_size: int) -> np.ndarray:
    """Build an im2col matrix for each pooling-window offset (top, left) and pooled row, with a 3 x 3 patch per column.

    Only the three horizontal shifts are copied. The matrices of successive rows overlap in memory.
    """
    height, channels, width, batch_size = x.shape
    rows = (height - 2) // pool_size
    columns = (width - 2) // pool_size
    x = x if x.strides[-1] == x.itemsize else np.ascontiguousarray(x)
    h_step, c_step, w_step, n_step = x.strides
    shape = (pool_size, pool_size * rows + 2, 3, channels, columns, batch_size)
    shifted = _aligned_copy(
        as_strided(
            x, shape, (w_step, h_step, w_step, c_step, pool_size * w_step, n_step)
        )
    )
    stacked = _three_row_view(
        shifted.reshape(pool_size, -1, 3 * channels, columns * batch_size)
    )
    return stacked.reshape(pool_size, rows, pool_size, *stacked.shape[2:]).transpose(
        2, 0, 1, 3, 4
    )


def _three_row_view(x: np.ndarray) -> np.ndarray:
    """Return a sliding view of contiguous ``(left, y, channel, column)`` that stacks three rows on the channel axis."""
    num_offsets, height, channels, columns = x.shape
    strides = [
        x.itemsize * step
        for step in (height * channels * columns, channels * columns, columns, 1)
    ]
    return np.ndarray(
        (num_offsets, height - 2, 3 * channels, columns), x.dtype, x, strides=strides
    )


def _conv_input_gradient(
    unpooled: np.ndarray, weights: np.ndarray, input_shape: tuple[int, ...]
) -> np.ndarray:
    """Compute a convolution's input gradient from its output gradient, zero-padded by two rows above and below."""
    pool_size, (_, channels, _, batch_size) = len(unpooled), input_shape
    flipped = weights[::-1].transpose(1, 2, 0, 3).reshape(3, channels, -1)
    stacked = _three_row_view(unpooled)
    grad_x = np.zeros(input_shape, unpooled.dtype)
    _, height, _, length = stacked.shape
    for col_offset in range(pool_size):
        grad_sum = np.zeros(
            (height, channels, length + 2 // pool_size * batch_size), grad_x.dtype
        )
        partial_grad = _aligned_empty(grad_sum.shape, grad_sum.dtype)
        for shift in range(3):
            left = (col_offset - shift) % pool_size
            start = (left + shift) // pool_size * batch_size
            partial_grad[..., :start] = partial_grad[..., start + length :] = 0
            _tiled_matmul(
                flipped[shift],
                stacked[left],
                out=partial_grad[..., start : start + length],
            )
            grad_sum += partial_grad
        grad_columns = grad_sum.reshape(height, channels, -1, batch_size)
        grad_x[:height, :, col_offset::pool_size][
            :, :, : grad_columns.shape[2]
        ] = grad_columns
    return grad_x


def _aligned_empty(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array so that SIMD vectors in a matmul do not straddle two cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape,
        dtype,
        buffer,
        -ctypes.addressof(ctypes.c_char.from_buffer(buffer)) % _CACHE_LINE_BYTES,
    )


def _aligned_copy(x: np.ndarray, dtype: np.dtype | None = None) -> np.ndarray:
    result = _aligned_empty(x.shape, x.dtype if dtype is None else dtype)
    result[...] = x
    return result
