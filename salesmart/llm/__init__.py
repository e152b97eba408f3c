"""Operations that turn a raw text corpus into clean, packed training sequences."""
