"""Jobs for partition and file layout, table maintenance, and transfers between data stores."""
