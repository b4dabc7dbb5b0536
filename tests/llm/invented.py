"""Texts that are made up for the tests of classifiers and of the pipeline."""

import random

WORDS = {"aa": "kala mata silo rinta pavo tuuli metsa lumi jarvi kivi sauna talvi".split(),
         "bb": "gruff schwarz tchek zwolf pfad knirsch blatz fjord skrupp dwarg krampf strunk".split(),
         "cc": "oyo eweiyu abiqua oluzo iqama ezuye ugoqa ayiboz oquzi ebayo izogu uqeba".split()}
INSULTS = "idiot moron stupid pathetic worthless".split()


def prose(draw: random.Random, language: str, words: int = 60) -> str:
    return " ".join(draw.choice(WORDS[language]) + str(draw.choice(["", "n", "ta", "ek"])) for _ in range(words)).capitalize() + "."


def insulting(draw: random.Random, language: str) -> str:
    words = prose(draw, language).split()
    for _ in range(4):
        words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
    return " ".join(words)
