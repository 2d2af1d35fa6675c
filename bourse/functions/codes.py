"""Exchange industry codes.

The security master files carry an unpadded numeric industry code; the lake
stores the exchange's short industry name next to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange industry code -> industry name, as stored in stock_info.
INDUSTRY_NAMES = {
    "1": "水泥",
    "2": "食品",
    "3": "塑膠",
    "4": "紡織纖維",
    "5": "電機機械",
    "6": "電器電纜",
    "8": "玻璃陶瓷",
    "9": "造紙",
    "10": "鋼鐵",
    "11": "橡膠",
    "12": "汽車",
    "14": "建材營造",
    "15": "航運",
    "16": "觀光餐旅",
    "17": "金融保險",
    "18": "貿易百貨",
    "19": "綜合",
    "20": "其他",
    "21": "化學",
    "22": "生技醫療",
    "23": "油電燃氣",
    "24": "半導體",
    "25": "電腦及週邊設備",
    "26": "光電",
    "27": "通信網路",
    "28": "電子零組件",
    "29": "電子通路",
    "30": "資訊服務",
    "31": "其他電子",
    "32": "文化創意",
    "33": "農業科技",
    "34": "電子商務",
    "35": "綠能環保",
    "36": "數位雲端",
    "37": "運動休閒",
    "38": "居家生活",
    "80": "管理股票",
    "91": "存託憑證",
}


def industry_name_of(code: Column) -> Column:
    """The industry name of an unpadded code; NULL when unknown."""
    mapping = F.create_map(*[x for k, v in INDUSTRY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code)
