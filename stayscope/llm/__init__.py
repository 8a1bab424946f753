"""Operations that turn raw crawls into training text: cleaning, deduplication, mixing and output."""
