"""A skip-chain conditional random field over the marked words of documents.

Every word has a label. Three kinds of potentials tie labels to what is seen and
to each other: those of the word's own features, those of words that follow one
another, and those of a group of alike words anywhere in the same document. A
group has a label of its own that all its words share a potential with, so a word
that comes a million times has a million links and not their square.

The potentials are learned by pseudo-likelihood from counts of what words look
like next to the labels around them; label 0 is "none of the kinds". Labels of
unseen words follow from loopy message passing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Passes of messages over a graph; labels of a few dozen words in a row settle well before.
PASSES = 30
#: Log weight against labels that a word is known not to have.
RULED_OUT = -60.0
#: Potentials are pulled towards what is believed before anything is observed, with the weight of so many words:
#: alike words have one label, by this log weight, and nothing else is known.
PRIOR = 1.0
ALIKE = 6.0
STEPS = 1_500


@dataclass
class Words:
    """Marked words of many documents, in order.

    ``features`` has a row of numbers below ``width`` for each word; ``label`` is -1
    where it isn't known; ``follows`` says that a word comes right after the one
    before; ``group`` numbers the sets of alike words, -1 for none.
    """

    features: np.ndarray
    label: np.ndarray
    follows: np.ndarray
    group: np.ndarray


@dataclass
class Potentials:
    """Log potentials: of features and labels, of neighbouring labels, and of a group's label and a word's."""

    own: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit(features: np.ndarray, around: np.ndarray, label: np.ndarray, count: np.ndarray, width: int, labels: int) -> Potentials:
    """Potentials under which the counted words are likeliest given the labels around them.

    ``around`` has the label before, the one behind and the group's for each kind of
    word counted, -1 where there is none.
    """
    believed = [np.zeros((width, labels)), np.zeros((labels, labels)), ALIKE * np.eye(labels)]
    now = [a.copy() for a in believed]
    total = count.sum()
    if not total:
        return Potentials(*now)
    before, behind, group = around.T
    seen = [a >= 0 for a in (before, behind, group)]
    weight = (count / total)[:, None]
    target = np.eye(labels)[label]
    ahead, last = [a.copy() for a in now], [a.copy() for a in now]
    # The gradient changes at most this much per step: half the number of potentials that meet in one word.
    rate = 1 / ((features.shape[1] + 3) / 2 + PRIOR / total)
    for step in range(STEPS):
        own, chain, skip = ahead
        scores = own[features].sum(axis=1)
        scores += chain[before] * seen[0][:, None] + chain.T[behind] * seen[1][:, None] + skip[group] * seen[2][:, None]
        off = weight * (target - np.exp(scores - _log_sum(scores, 1)[:, None]))
        slopes = [np.zeros_like(a) for a in believed]
        for column in features.T:
            np.add.at(slopes[0], column, off)
        np.add.at(slopes[1], before[seen[0]], off[seen[0]])
        np.add.at(slopes[1].T, behind[seen[1]], off[seen[1]])
        np.add.at(slopes[2], group[seen[2]], off[seen[2]])
        now = [a + rate * (slope - PRIOR / total * (a - b)) for a, b, slope in zip(ahead, believed, slopes)]
        ahead = [a + step / (step + 3) * (a - b) for a, b in zip(now, last)]
        last = now
    return Potentials(*now)


def marginals(words: Words, potentials: Potentials) -> np.ndarray:
    """The probability of each label for each word, known labels being kept."""
    labels = potentials.chain.shape[0]
    own = potentials.own[words.features].sum(axis=1)
    known = words.label >= 0
    own[known] = np.where(np.eye(labels, dtype=bool)[words.label[known]], 0.0, RULED_OUT)
    second = np.flatnonzero(words.follows)
    first = second - 1
    grouped = np.flatnonzero(words.group >= 0)
    group = words.group[grouped]
    onward, backward, down = (np.zeros_like(own) for _ in range(3))
    up = np.zeros((len(grouped), labels))
    for _ in range(PASSES):
        held = own + onward + backward + down
        sent = held[first] - backward[first]
        returned = held[second] - onward[second]
        raised = held[grouped] - down[grouped]
        onward[second] = _log_sum(sent[:, :, None] + potentials.chain, 1)
        backward[first] = _log_sum(returned[:, None, :] + potentials.chain, 2)
        up = _log_sum(raised[:, None, :] + potentials.skip, 2)
        up -= up.max(axis=1, keepdims=True)
        shared = np.zeros((group.max(initial=-1) + 1, labels))
        np.add.at(shared, group, up)
        down[grouped] = _log_sum((shared[group] - up)[:, :, None] + potentials.skip, 1)
        for message in (onward, backward, down):
            message -= message.max(axis=1, keepdims=True)
    held = own + onward + backward + down
    return np.exp(held - _log_sum(held, 1)[:, None])
