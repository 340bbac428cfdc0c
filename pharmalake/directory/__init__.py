"""FDA National Drug Code (NDC) directories, approval lists and the marts that describe each NDC."""
