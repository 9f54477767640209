(SELECT *, unnest([1, 2, 3]) AS pairing, unnest([@real(ref_1), @real(ref_2), @real(ref_3)]) AS ref FROM $1)
