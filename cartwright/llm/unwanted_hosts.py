"""A block list of hosts by what their names advertise.

Hosts of unwanted sites come and go, but their names keep saying what they offer. So the list is made
from words instead of known hosts. Only whole words count, as many a town or shop has one of them inside its
name. Some give a site away by themselves. Others are common on good sites too (adult education, free
software); they count only where a subject meets a second word of that sort in one label of the host, as in
cheap-loans. Where a list of hosts is at hand, give it to judge_urls instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.url_filter import host_and_path

PLAIN = """
porn xxx hentai milf camgirl sexcam sexchat sexshop escortgirl
casino jackpot poker sportsbook bookmaker roulette blackjack
viagra levitra tramadol xanax phentermine
doorwaypage linkfarm popunder adserver doubleclick warez paydayloan
""".split()

SUBJECTS = """
adult sex sexy nude nudes naked erotic escort escorts fetish cam cams dating singles
bet bets betting slot slots lottery lotto bingo wager odds gamble gambling
pill pills cialis pharmacy pharma meds drug drugs steroid steroids diet slimming
spam seo backlink backlinks link links traffic clicks followers likes
ad ads advert adverts banner banners popup popups tracker trackers tracking
virus trojan malware keygen hack hacks hacked crack cracks cracked cheats serials torrent torrents pirate
loan loans credit debt forex crypto replica replicas fake
""".split()

LURES = """
best big bonus buy cash cheap cheapest click deal deals discount earn easy exchange farm fast free girls
hot instant live lucky mega money network now online order premium prize profit quick rich sale server
shop spin store super top track video videos vip win winner winners x xx
""".split()


def unwanted_hosts(pages: DataFrame) -> DataFrame:
    """Distinct hosts of the pages' URLs whose names advertise what a corpus shouldn't hold.

    Case doesn't count. Words of a label are what stands between its hyphens. Null URLs and those
    without ``://`` have no host.
    """
    host, _ = host_and_path("url")

    def advertises(label):
        words = F.split(label, "-")
        subjects = F.array_intersect(words, F.array(*map(F.lit, SUBJECTS)))
        lures = F.array_intersect(words, F.array(*map(F.lit, LURES)))
        return F.arrays_overlap(words, F.array(*map(F.lit, PLAIN))) | (
            (F.size(subjects) > 0) & (F.size(subjects) + F.size(lures) > 1))

    return pages.select(host.alias("host")).distinct().where(F.exists(F.split("host", r"\."), advertises))
