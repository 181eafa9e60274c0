SELECT src, dst FROM links UNION SELECT dst, src FROM links
