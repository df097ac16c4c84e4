"""Loop-based reference implementations of audio features and image operations, written from their definitions."""

import math
import re
import struct

import numpy as np
import pandas as pd

from fitloom.functions.codecs import DecodeError, read_image
from tests.support.frames import table

FFT_FREQUENCIES = np.arange(1025) * 22_050 / 2048


def _decode_audio(content: bytes) -> np.ndarray | None:
    chunks, offset = {}, 12
    while content[:4] == b"RIFF" and offset + 8 <= len(content):
        chunk_id, size = struct.unpack_from("<4sI", content, offset)
        if offset + 8 + size <= len(content):
            chunks[chunk_id] = content[offset + 8 : offset + 8 + size]
        offset += 8 + size + size % 2
    if not chunks.get(b"data"):
        return None
    _, channels, sample_rate, _, _, bit_depth = struct.unpack_from(
        "<HHIIHH", chunks[b"fmt "]
    )
    data = chunks[b"data"]
    samples = (
        np.frombuffer(data, "<i2") / 32768
        if bit_depth == 16
        else np.frombuffer(data, "u1") / 128 - 1
    )
    mono = samples.reshape(-1, channels).mean(axis=1)
    positions = (
        np.arange(math.ceil(len(mono) * 22_050 / sample_rate)) * sample_rate / 22_050
    )
    return np.interp(positions, np.arange(len(mono)), mono)[: 30 * 22_050]


def load_audio_clips(folder: str) -> dict[str, np.ndarray]:
    df = table(folder, "audio_files")
    wav_files = (
        pair
        for pair in zip(df.file_path, df.file_bytes)
        if re.fullmatch(r"[^/]+/[^/]+\.wav", pair[0])
    )
    return {
        path: samples
        for path, content in wav_files
        if (samples := _decode_audio(content)) is not None
    }


def _split_into_frames(samples: np.ndarray, pad_mode: str) -> list[np.ndarray]:
    padded = np.pad(samples, 1024, mode=pad_mode)
    return [padded[start : start + 2048] for start in range(0, len(samples) + 1, 512)]


def _magnitude_spectrogram(samples: np.ndarray) -> np.ndarray:
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    return np.array(
        [
            np.abs(np.fft.fft(frame * window))[:1025]
            for frame in _split_into_frames(samples, "constant")
        ]
    )


def _mel_filter_bank() -> np.ndarray:
    max_mel = 15 + 27 * math.log(11.025, 6.4)
    edges = [
        200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27)
        for mel in np.linspace(0, max_mel, 130)
    ]
    return np.array(
        [
            np.maximum(
                0,
                np.minimum(
                    (FFT_FREQUENCIES - low) / (peak - low),
                    (high - FFT_FREQUENCIES) / (high - peak),
                ),
            )
            * 2
            / (high - low)
            for low, peak, high in zip(edges, edges[1:], edges[2:])
        ]
    )


def _log_mel_spectrogram(samples: np.ndarray) -> np.ndarray:
    log_mel = 10 * np.log10(
        np.maximum(_mel_filter_bank() @ _magnitude_spectrogram(samples).T ** 2, 1e-10)
    )
    return np.maximum(log_mel, log_mel.max() - 80)


def audio_spectral_summary(folder: str) -> pd.DataFrame:
    rows = []
    for path, samples in load_audio_clips(folder).items():
        spectra = _magnitude_spectrogram(samples)
        features = {
            "centroid": [
                np.average(FFT_FREQUENCIES, weights=spectrum) if spectrum.any() else 0
                for spectrum in spectra
            ],
            "rolloff": [
                FFT_FREQUENCIES[
                    np.searchsorted(spectrum.cumsum(), 0.85 * spectrum.sum())
                ]
                for spectrum in spectra
            ],
            "zcr": [
                np.count_nonzero(np.diff(frame < -1e-10)) / 2048
                for frame in _split_into_frames(samples, "edge")
            ],
        }
        row = {"file_path": path, "genre": path.split("/")[0], "frames": len(spectra)}
        for name, values in features.items():
            row |= {f"{name}_mean": np.mean(values), f"{name}_std": np.std(values)}
        rows.append(row)
    return pd.DataFrame(rows)


def audio_mfcc_summary(folder: str) -> pd.DataFrame:
    rows = []
    for path, samples in load_audio_clips(folder).items():
        log_mel = _log_mel_spectrogram(samples)
        for order in range(20):
            dct_basis = np.cos(np.pi * order * (2 * np.arange(128) + 1) / 256)
            mfcc = dct_basis @ log_mel * math.sqrt((2 if order else 1) / 128)
            rows.append((path, order, mfcc.mean(), mfcc.std()))
    return pd.DataFrame(
        rows, columns=["file_path", "coefficient", "mfcc_mean", "mfcc_std"]
    )


def audio_mel_images(folder: str) -> pd.DataFrame:
    def resize_1d(values: np.ndarray) -> np.ndarray:
        return np.interp(
            (np.arange(224) + 0.5) * len(values) / 224 - 0.5,
            np.arange(len(values)),
            values,
        )

    rows = []
    for path, samples in load_audio_clips(folder).items():
        log_mel = _log_mel_spectrogram(samples)
        image = (log_mel - log_mel.min()) / (log_mel.max() - log_mel.min() + 1e-9)
        image = np.apply_along_axis(
            resize_1d, 1, np.apply_along_axis(resize_1d, 0, image)
        )
        rows += zip([path] * 224, range(224), image.mean(axis=1), image.std(axis=1))
    return pd.DataFrame(rows, columns=["file_path", "row_no", "row_mean", "row_std"])


def resize_by_area(image: np.ndarray) -> np.ndarray:
    """Resize to 64x64 by upsampling each axis 64 times and averaging the subpixels of each output pixel."""
    for _ in range(2):
        image = (
            np.repeat(image, 64, axis=0)
            .reshape(64, *image.shape)
            .mean(axis=1)
            .swapaxes(0, 1)
        )
    return image


def load_images(folder: str) -> dict[str, np.ndarray]:
    """Load images with matching paths at their original size. The decoder has its own round-trip tests."""
    df, images = table(folder, "sign_images"), {}
    for path, content in zip(df.file_path, df.file_bytes):
        try:
            if re.fullmatch(r"[^/]+/[^/]+\.(png|jpg|jpeg|ppm|bmp)", path):
                images[path] = read_image(content)
        except DecodeError:
            continue
    return images


def compute_image_embeddings(folder: str) -> dict[str, np.ndarray]:
    images = load_images(folder)
    feature_maps = np.array([resize_by_area(image) for image in images.values()])
    for _, layer in (
        table(folder, "frozen_filters")
        .sort_values(["layer_no", "out_channel"])
        .groupby("layer_no")
    ):
        kernels = np.stack(layer.weights).reshape(len(layer), 3, 3, -1)
        size, padded = feature_maps.shape[1], np.pad(
            feature_maps, ((0, 0), (1, 1), (1, 1), (0, 0))
        )
        taps = (
            padded[:, r : r + size : 2, c : c + size : 2] @ kernels[:, r, c].T
            for r in range(3)
            for c in range(3)
        )
        feature_maps = np.clip(sum(taps) + layer.bias.to_numpy(), 0, 6)
    return dict(zip(images, feature_maps.mean(axis=(1, 2))))


def augment_image(
    tensor: np.ndarray, flipped: bool, rotation: float, zoom: float, contrast: float
) -> np.ndarray:
    """Apply a horizontal flip, anticlockwise rotation, zoom and contrast adjustment.

    Pixel coordinates are complex numbers, so rotation and zoom combine into one multiplication.
    """
    padded = np.pad(
        tensor[:, ::-1] if flipped else tensor,
        ((64, 64), (64, 64), (0, 0)),
        mode="symmetric",
    )
    warped = np.empty_like(tensor)
    for row, column in np.ndindex(64, 64):
        source = complex(column - 31.5, 31.5 - row) / (
            zoom * np.exp(2j * np.pi * rotation)
        )
        (top, dy), (left, dx) = divmod(95.5 - source.imag, 1), divmod(
            95.5 + source.real, 1
        )
        patch = padded[int(top) : int(top) + 2, int(left) : int(left) + 2]
        warped[row, column] = np.einsum("r,c,rck->k", [1 - dy, dy], [1 - dx, dx], patch)
    return np.clip(
        (warped - warped.mean(axis=(0, 1))) * contrast + warped.mean(axis=(0, 1)), 0, 1
    )
